"""The nine marts. Each fact table is aggregated before joining, so cargo fan-out cannot distort call metrics."""
