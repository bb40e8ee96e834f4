-- Stored posts longer than 50 code points, with their length.
select id, cast(length(content) as integer) as n_chars from post_store where length(content) > 50
