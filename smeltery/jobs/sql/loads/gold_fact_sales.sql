select * exclude (country, category) from described_facts
