select * from described_facts
