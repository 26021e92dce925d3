select distinct bdate
from silver_demographics
where bdate not between date '1916-02-10' and date '2025-01-01'
