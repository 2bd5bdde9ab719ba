SELECT type, type <> 'Paid' AS is_free FROM app_listings
