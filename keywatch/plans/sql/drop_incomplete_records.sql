-- Landed records with both an id and content.
select * from web_posts_raw where id is not null and content is not null
