"""End-to-end pipelines: loan cleaning, panel repair, the behavioural table and reports."""
