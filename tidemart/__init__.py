"""tidemart: a Spark warehouse for marketplace order data.

Raw CSV exports of orders, order lines, payments, reviews, customers, products and sellers are
landed per load date, typed in a staging layer, modelled as a star schema (one fact row per order
line), aggregated into daily, product, customer and seller marts and exposed as dashboard views.
Quality rules cover every layer. Everything is expressed as DataFrame transformations so that
Catalyst and adaptive query execution choose the physical plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
