-- Records the posts load rejects, with the first reason that applies.
select * from (
  select *,
    case
      when id is null and source is null and author is null and article_url is null and title is null
           and short_description is null and created_at_utc is null and tags is null and content is null
        then 'truncated_file'
      when id is null then 'missing_id'
      when content is null then 'missing_content'
    end as reason
  from web_posts_raw
) where reason is not null
