WITH described AS (
    SELECT o_custkey AS c_custkey, o_totalprice AS price, lines, quantity,
        unnest(['all', 'only ' || o_orderstatus]) AS segment
    FROM {{table orders}} LEFT JOIN (
        SELECT l_orderkey, count(*) AS lines, coalesce(sum(l_quantity), 0) AS quantity
        FROM {{table lineitem}} GROUP BY ALL
    ) ON o_orderkey = l_orderkey
), segments AS (
    SELECT c_custkey, segment, count(*) AS count, max(price) AS price_max, avg(price) AS price_mean,
        coalesce(sum(price), 0) AS price_sum, avg(lines) AS lines_mean,
        coalesce(sum(lines), 0)::BIGINT AS lines_sum, max(quantity) AS quantity_max, avg(quantity) AS quantity_mean
    FROM described GROUP BY ALL
)
SELECT *, coalesce(open_count, 0) / all_count AS all_open_share
FROM (SELECT c_custkey FROM customer)
LEFT JOIN (
    SELECT c_custkey, COLUMNS(* EXCLUDE (c_custkey, segment)) AS "all_\0" FROM segments WHERE segment = 'all'
) USING (c_custkey)
LEFT JOIN (
    SELECT c_custkey, COLUMNS(* EXCLUDE (c_custkey, segment)) AS "open_\0" FROM segments WHERE segment = 'only O'
) USING (c_custkey)
