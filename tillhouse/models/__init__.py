"""The layered sales models: raw tables, staging, monthly and daily aggregates, and the mart."""
