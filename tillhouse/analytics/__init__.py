"""Customer, product and correction reports built on the cleaned sales data."""
