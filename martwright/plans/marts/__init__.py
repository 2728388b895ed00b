"""The star schema: dimensions, facts, the payment pivot and the daily rollup."""
