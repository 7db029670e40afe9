-- Clicks with an install of the same user within the next 24 hours.
SELECT (make_timestamp(epoch_ms * 1000))::DATE AS day, channel, count(*) AS clicks, count(*) FILTER (converts) AS converted_clicks,
       count(*) FILTER (converts) / count(*) AS conversion
FROM (SELECT c.*, EXISTS (SELECT 1 FROM marketing_events i WHERE i.user_id = c.user_id AND i.behavior = 'INSTALL'
                          AND i.epoch_ms > c.epoch_ms AND i.epoch_ms < c.epoch_ms + 86400000) AS converts
      FROM marketing_events c WHERE c.behavior = 'CLICK' AND c.channel IS NOT NULL)
GROUP BY 1, 2
