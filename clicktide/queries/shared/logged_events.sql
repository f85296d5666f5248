-- The posted events that the collector accepts, with day, hour and funnel step.
SELECT * FROM (
    WITH undated AS (SELECT * FROM vetted_events WHERE decision = 'accepted') {with_calendar}
)
