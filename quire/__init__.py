"""quire: a Spark engine for building and querying catalogs of research articles.

The catalog is one fact table (``articles``) and three dimensions
(``article_types``, ``categories``, ``venues``) plus an id counter table. The
importer turns delivered spreadsheet rows, abstract listings and document
files into articles and merges them into the catalog on the natural key
(normalized title, year, venue). Every operator is a DataFrame-in,
DataFrame-out function, so plans compose and Catalyst optimises them whole.
"""

__version__ = "0.1.0"
