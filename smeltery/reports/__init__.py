"""Business reports on customers, products and sales.

`lines` are cleaned sales lines with the fact table's column names (`gold.sales_lines`), and
`customers` and `products` are the dimensions. Lines are aggregated before any window function, so
window partition size is bounded by the number of calendar periods, regardless of how many lines a
customer or product has.
"""
