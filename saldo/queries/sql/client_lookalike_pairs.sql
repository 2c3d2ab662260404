-- Two names are one edit apart if they agree before some position and after it.
WITH names AS MATERIALIZED (
    SELECT DISTINCT client_rk, birth_date, replace(lower(client_name), ' ', '') AS name
    FROM dm_client
    WHERE name <> ''
)
SELECT least(a.client_rk, b.client_rk) AS client_rk_a,
    greatest(a.client_rk, b.client_rk) AS client_rk_b,
    min(if(a.name = b.name, 0, 1)) AS name_distance
FROM names a
JOIN names b ON a.birth_date = b.birth_date AND a.client_rk <> b.client_rk
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i) AND a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
    FOR i IN range(length(a.name))
])
GROUP BY ALL
