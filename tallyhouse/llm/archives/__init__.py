"""Write pages to ZIP-packaged web archives (WACZ) and read their records without extracting them."""
