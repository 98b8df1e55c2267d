"""Mall sales, stock levels and web shop recommendations."""
