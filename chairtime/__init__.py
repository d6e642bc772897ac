"""chairtime: Spark operators for businesses that sell appointments and retail stock.

Reports, a stock ledger, availability search, booking pipelines and row-level
visibility, written as DataFrame plans over whole tables.
"""

__version__ = "0.1.0"
