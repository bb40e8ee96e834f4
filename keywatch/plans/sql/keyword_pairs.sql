-- Keywords that hit the same posts, with their lift.
with keywords as (select distinct lower(pattern) as keyword from threat_terms),
hits as (select p.id, k.keyword from post_store p join keywords k on p.content <> '' and contains(lower(p.content), k.keyword)),
own as (select keyword, count(*) as posts from hits group by all)
select a.keyword as keyword_a, b.keyword as keyword_b, count(*) as posts_both,
  any_value(x.posts) as posts_a, any_value(y.posts) as posts_b,
  count(*) * (select count(*) from post_store)::double / (any_value(x.posts) * any_value(y.posts)) as lift
from hits a join hits b on a.id = b.id and a.keyword < b.keyword
join own x on x.keyword = a.keyword join own y on y.keyword = b.keyword
group by all
