select distinct gen from silver_demographics
