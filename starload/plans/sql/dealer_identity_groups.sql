WITH RECURSIVE named AS (
    SELECT DISTINCT dealer_id, CASE WHEN length(name) <= 2000 THEN name END AS name
    FROM {{dealer_names}}
    WHERE trim(dealer_id, ' ') <> '' AND dealer_id <> 'UNKNOWN' AND length(dealer_id) <= 200
), reachable(dealer_id, other) AS (
    SELECT dealer_id, dealer_id FROM named
    UNION
    SELECT r.dealer_id, b.dealer_id
    FROM reachable r JOIN named a ON a.dealer_id = r.other JOIN named b ON b.name = a.name
)
SELECT dealer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
