"""Spark-native accounting analytics.

Every job is a DataFrame transformation over the landed tables of a bookkeeping
service (invoices, bills, payments, credits, expenses, chart of accounts, ledger
postings and whole report responses). Money stays exact decimal, dates are
explicit parameters, and every result carries ``org_id`` so one job covers all
organizations and periods at once.
"""

__all__ = ["schemas"]
