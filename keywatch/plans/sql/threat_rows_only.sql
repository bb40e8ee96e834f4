-- Stored enrichment rows that carry a category.
select * from hit_store where category is not null
