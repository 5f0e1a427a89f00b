SELECT DISTINCT id, upper(referringproviderid) AS src, upper(providerid) AS dst
FROM claims
WHERE src <> dst AND src IN (SELECT upper(id) FROM providers) AND dst IN (SELECT upper(id) FROM providers)
