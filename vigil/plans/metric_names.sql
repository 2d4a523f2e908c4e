-- Distinct metric names.
SELECT DISTINCT name FROM metric_samples
