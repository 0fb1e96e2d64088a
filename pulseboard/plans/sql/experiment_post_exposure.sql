-- Each post's share of views and CTR in the treatment group against control.
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     p AS (SELECT experiment, post_id,
                  count(*) FILTER (WHERE action = 'view' AND exp_group = control_group) AS views_control,
                  count(*) FILTER (WHERE action = 'view' AND exp_group = treatment_group) AS views_treatment,
                  count(*) FILTER (WHERE action = 'like' AND exp_group = control_group) AS likes_control,
                  count(*) FILTER (WHERE action = 'like' AND exp_group = treatment_group) AS likes_treatment
           FROM experiments JOIN f ON exp_group IN (control_group, treatment_group) AND day BETWEEN start_date AND end_date AND action IN ('view', 'like')
           GROUP BY 1, 2)
SELECT *, views_treatment / nullif(sum(views_treatment) OVER e, 0) - views_control / nullif(sum(views_control) OVER e, 0) AS share_change,
       likes_control / nullif(views_control, 0) AS ctr_control, likes_treatment / nullif(views_treatment, 0) AS ctr_treatment
FROM p WINDOW e AS (PARTITION BY experiment)
