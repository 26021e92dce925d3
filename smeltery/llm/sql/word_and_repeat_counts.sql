with split as (
    select doc_id, coalesce(text, '') as whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') as words,
        [l for l in string_split(whole, chr(10)) if regexp_matches(l, '[^\x20\x09-\x0D]')] as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select doc_id, place,
        list(word) over (partition by doc_id order by place rows between 0 preceding and 4 following)
            as five
    from placed
), covered as (
    select doc_id, unnest(range(place, place + 5)) as place
    from windows
    qualify count(*) over (partition by doc_id, five) > 1
), repeats as (
    select doc_id, count(distinct place) as n from covered group by doc_id
)
select doc_id, len(words) as n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from split left join repeats using (doc_id)
