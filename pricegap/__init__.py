"""pricegap: a Spark-native lakehouse job that finds price gaps between two card marketplaces.

Layers
------
bronze  every card record of the catalog API responses, as received, stamped with one run time
silver  one typed row per (card id, name), with two decimal prices from the first quote
gold    cards priced above a floor whose price gap exceeds a percentage, largest gap first

Scalar column helpers live in :mod:`pricegap.functions`, DataFrame operators in
:mod:`pricegap.operators`, readers and writers in :mod:`pricegap.sources`, the batch jobs in
:mod:`pricegap.plans` and the continuous jobs in :mod:`pricegap.streaming`.
"""

__version__ = "0.1.0"
