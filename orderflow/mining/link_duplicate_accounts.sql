WITH RECURSIVE contacts AS (
    SELECT id, 'mail' AS kind,
           translate(trim(contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM shop_customer
    UNION ALL
    SELECT id, 'phone', nullif(regexp_replace(contact_phone, '[^0-9]', '', 'g'), '9990000000000') FROM shop_customer
),
links AS (
    SELECT a.id AS here, b.id AS there FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
),
reachable AS (
    SELECT id AS customer_id, id AS here FROM shop_customer
    UNION
    SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, min(here) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
