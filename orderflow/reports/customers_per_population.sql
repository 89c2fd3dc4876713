WITH
-- with: pools
populations AS (
    SELECT f[1] AS city_name, CAST(sum(number) AS BIGINT) AS population
    FROM records WHERE pool = 'city_aux' AND number > 0
    GROUP BY ALL
),
residents AS (
    SELECT city_name, count(account.id) AS customer_count
    FROM city LEFT JOIN shop_customer account ON account.city_id = city.id
    GROUP BY ALL
)
SELECT *, 1000 * customer_count / population AS customers_per_thousand
FROM residents LEFT JOIN populations USING (city_name)
