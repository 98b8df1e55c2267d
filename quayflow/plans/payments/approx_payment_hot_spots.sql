WITH entities AS (
    SELECT
        unnest(['card', 'merchant', 'address']) AS entity_kind,
        unnest([card_id, merchant_id, ip_address]) AS entity
    FROM payments
)
SELECT
    entity_kind, entity,
    count(*) AS approx_count,
    (sum(count(*)) OVER (PARTITION BY entity_kind))::BIGINT AS kind_total
FROM entities
WHERE entity <> ''
GROUP BY entity_kind, entity
QUALIFY approx_count * 200 >= kind_total
