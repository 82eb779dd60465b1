-- Each event of the feed once, prepared and scored.
SELECT *, received_at <= timestamp + INTERVAL 24 HOURS AS is_timely
FROM {prepared_feed}, LATERAL {rule_points}
