SELECT date, edition, fq28_segment, sum(s.dau)::BIGINT AS dau, sum(four_wau)::BIGINT AS dau_28,
       sum(s.dau) / nullif(sum(four_wau), 0) AS stickiness,
       sum(s.dau) / nullif(sum(sum(s.dau)) OVER (PARTITION BY date, edition), 0) AS dau_share,
       sum(earned) / nullif(sum(s.dau), 0) AS arpdau,
       sum(minutes_used) / nullif(sum(s.dau), 0) AS minutes_per_user,
       sum(sessions) / nullif(sum(s.dau), 0) AS sessions_per_user
FROM ${parsed_segments} s
GROUP BY date, edition, fq28_segment
