WITH RECURSIVE edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM {{referrals}}),
members AS MATERIALIZED (
    SELECT provider, first_value(provider) OVER (PARTITION BY network ORDER BY n_referred DESC, provider) AS origin
    FROM (SELECT *, (SELECT count(*) FROM edges WHERE src = provider) AS n_referred FROM {{referral_networks}})
),
walks(provider, hops) AS (
    SELECT origin, 0::BIGINT FROM members
    UNION SELECT dst, hops + 1 FROM walks JOIN edges ON src = provider WHERE hops < (SELECT count(*) FROM members)
),
distances AS MATERIALIZED (SELECT provider, min(hops) AS hops FROM walks GROUP BY provider),
paths(provider, path) AS (
    SELECT provider, [provider] FROM distances WHERE hops = 0
    UNION ALL
    SELECT dst, list_append(min(path), dst)
    FROM paths JOIN edges ON src = paths.provider JOIN distances ON distances.provider = dst AND hops = len(path)
    GROUP BY dst
)
SELECT provider, origin, hops, array_to_string(path, ',') AS path
FROM members LEFT JOIN distances USING (provider) LEFT JOIN paths USING (provider)
