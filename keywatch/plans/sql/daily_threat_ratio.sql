-- Share of threat rows among all stored enrichment rows per day and source.
select event_date, source, threat_count, total_events,
  ((2000 * threat_count + total_events) // (2 * total_events)) / 1000.0 as threat_ratio
from (
  select cast(timezone('UTC', created_at_utc) as date) as event_date, source,
    count(category) as threat_count, count(*) as total_events
  from hit_store group by all
)
order by event_date nulls first, source nulls first
