SELECT * FROM metric_samples
WHERE ts >= TIMESTAMPTZ '2026-03-02 08:01:00+00' AND ts < TIMESTAMPTZ '2026-03-02 08:04:00+00'
