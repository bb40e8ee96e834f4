-- Critical posts whose author had a medium one in the seven days before.
with hits as (
  select distinct p.id, p.source, p.author, p.created_at_utc, l.severity
  from post_store p join threat_terms l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
  where p.author is not null and p.created_at_utc is not null
)
select c.id, c.source, c.author, c.created_at_utc, count(*) as medium_posts, min(m.created_at_utc) as first_medium_at
from hits c join hits m using (source, author)
where c.severity = 'critical' and m.severity = 'medium'
  and m.created_at_utc < c.created_at_utc and c.created_at_utc - m.created_at_utc <= interval 168 hours
group by all
