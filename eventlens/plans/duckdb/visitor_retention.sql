-- Days with page views of the users first seen on each day.
WITH d AS (SELECT DISTINCT user_id, (make_timestamp(epoch_s * 1000000))::DATE AS day FROM behavior_log
           WHERE behavior = 'pv' AND epoch_s IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, day, cohort_size, count(*) AS visitors, count(*) / cohort_size AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_size
