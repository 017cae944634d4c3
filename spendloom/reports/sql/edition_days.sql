-- All audience figures per edition and day.
WITH parsed AS (SELECT * FROM ${parsed_segments} WHERE edition IS NOT NULL), sums AS (
    SELECT edition, date, sum(dau)::BIGINT AS dau, sum(engaged_28)::BIGINT AS mhu,
           sum(four_wau)::BIGINT AS dau_28, sum(engaged_dau)::BIGINT AS mhdau,
           sum(earned::DECIMAL(30, 6)) AS money,
           sum(if(engaged, earned, 0)::DECIMAL(30, 6)) AS engaged_money,
           round(sum(minutes_used::DECIMAL(30, 6)))::BIGINT AS time_spent_min,
           sum(sessions)::BIGINT AS sessions, sum(installs)::BIGINT AS installs,
           sum(lasting)::BIGINT AS lasting
    FROM parsed
    GROUP BY edition, date
)
SELECT day.* EXCLUDE (money, engaged_money, lasting),
       round(day.money)::BIGINT AS revenue,
       round((day.money * 100)::DOUBLE / nullif(day.dau, 0)) / 100 AS arpdau,
       round((day.engaged_money * 100)::DOUBLE / nullif(day.mhdau, 0)) / 100 AS arpmhdau,
       later.lasting AS mhu_installs
FROM sums day
LEFT JOIN sums later ON later.edition = day.edition AND later.date = day.date + 27
