SELECT
    seq, transaction_id, card_id, amount, risk,
    coalesce(risk, 'unknown') AS risk_level,
    CASE WHEN amount > 1000 THEN 'FRAUD' ELSE 'GENUINE' END AS fraud_label
FROM payments LEFT JOIN card_risk USING (card_id)
