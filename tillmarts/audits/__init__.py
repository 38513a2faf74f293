"""Data quality audits that quantify dropped, double-counted and mislabelled data in the sources and the refresh."""
