-- Stored hits whose (category, keyword) left the active lexicon.
select category, keyword, count(*) as row_count, count(distinct id) as post_count
from hit_store h
where category is not null
  and not exists (select 1 from threat_terms t where t.category = h.category and t.pattern = h.keyword)
group by category, keyword
