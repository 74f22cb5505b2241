"""The models and table operations, one module per subject: staging, dimensions, usage,
revenue, uptime, incidents, metrics, dashboards and quality checks."""
