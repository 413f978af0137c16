"""cpelens: Spark jobs over platform names (CPE 2.3) from a product dictionary and
vulnerability feeds.

The package loads the dictionary and the yearly feeds into two name tables, builds
deduplicated product catalogs from them, reports product counts by platform class and
vendor, and reconciles which products appear in one source, the other or both. Every
step is a DataFrame transformation, source or sink, so the same code runs on a laptop
and on a large cluster.
"""

__version__ = "0.1.0"
