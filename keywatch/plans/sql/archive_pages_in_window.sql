-- Blog archive pages dated 2026-06-26 to 2026-07-01.
select crawl_id, archive_date from listing_pages
where source = 'ledgerblog' and archive_date between date '2026-06-26' and date '2026-07-01'
