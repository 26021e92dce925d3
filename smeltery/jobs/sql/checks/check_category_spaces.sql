select *
from silver_categories
where list_bool_or([regexp_matches(text, '^ | $') for text in [cat, subcat, maintenance]])
