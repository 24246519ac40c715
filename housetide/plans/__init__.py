"""The warehouse models as lazy DataFrame plans: staging, cleaning, star schema and reports."""
