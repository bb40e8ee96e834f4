-- Threat match rows per day, source and category of the stored enrichment.
select cast(timezone('UTC', created_at_utc) as date) as event_date, source, category, count(*) as threat_count
from hit_store where category is not null
group by all
order by event_date nulls first, source nulls first, category nulls first
