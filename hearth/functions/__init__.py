"""Column-expression helpers shared by all KPIs (JVM-side, no Python UDFs)."""
