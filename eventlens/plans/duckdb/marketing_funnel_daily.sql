-- Daily promotion funnel per channel.
WITH f AS (
  SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel,
         count(*) FILTER (WHERE behavior = 'CLICK') AS clicks,
         count(*) FILTER (WHERE behavior = 'DOWNLOAD') AS downloads,
         count(*) FILTER (WHERE behavior = 'INSTALL') AS installs,
         count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls
  FROM marketing_events WHERE channel IS NOT NULL AND epoch_ms IS NOT NULL
  GROUP BY ALL
)
SELECT day, channel, clicks, downloads, installs, uninstalls, installs - uninstalls AS net_installs FROM f
