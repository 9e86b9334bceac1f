"""loanlens: loan-level mortgage credit-risk data preparation on Spark.

Loads delivered origination and monthly performance records, profiles and
validates them, repairs missing values, and builds leakage-free modelling tables
with rolling delinquency features, amortisation measures and a 12-month default
label, all as DataFrame transformations.
"""

__version__ = "0.1.0"
