-- The decoded events whose time lies in the years 1 to 9999, with day, hour and funnel step.
SELECT * FROM (WITH undated AS (SELECT * FROM log_events) {with_calendar})
