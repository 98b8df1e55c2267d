"""Card payments: fraud rules, fraud rings and a chargeback model."""
