-- The groups, levels and limits of each claimed scheme.
-- uses: effective_master
SELECT scheme_code, min(feed) AS feed, count(DISTINCT group_name) AS group_count,
       count(DISTINCT level_type) AS level_count, count(DISTINCT member) AS member_count,
       group_count > 1 AND level_count > 1 AS mixed_levels, min(cap) AS cap, min(usage_limit) AS usage_limit,
       regexp_replace(trim(scheme_code, ' '), '^(LTR....N.*)[A-Z]$', '\1') AS base_code,
       starts_with(scheme_code, 'LFG') AS is_free_goods, NOT starts_with(scheme_code, 'L') AS is_site_code
FROM effective_master
GROUP BY scheme_code
