"""KPI query plans, one module per dashboard area."""
