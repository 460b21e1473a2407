"""Source, dimension and fact audits that report which rows the loads accept, miss or drop."""
