WITH RECURSIVE referrals AS {{referrals}},
ties(one, other) AS (SELECT DISTINCT unnest([src, dst]), unnest([dst, src]) FROM referrals),
reached(provider, member) AS (
    SELECT upper(id), upper(id) FROM providers
    UNION SELECT provider, other FROM reached JOIN ties ON one = member
)
SELECT provider, min(member) AS network, count(*) AS n_providers, coalesce(sum(n_made), 0)::BIGINT AS n_referrals
FROM reached LEFT JOIN (SELECT src AS member, count(*) AS n_made FROM referrals GROUP BY src) USING (member)
GROUP BY provider
