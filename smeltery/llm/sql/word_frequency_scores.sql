-- No word is empty, so the empty string can stand for the end of a text.
with tokens as (
    select doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) as token
    -- DuckDB has no crc32 of its own, so the caller supplies the table of each id's checksum.
    from (select *, crc32 % 7 = 2 as held_out from documents join id_checksums using (doc_id))
), counts as (
    select token, count(*) as n from tokens where not held_out group by token
)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known,
    (select coalesce(sum(n), 0)::bigint from counts) as train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (select coalesce(sum(n + 1), 0) + 1 from counts))) as base_score
from tokens left join counts using (token)
group by doc_id, held_out
