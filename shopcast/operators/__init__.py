"""DataFrame-to-DataFrame operators: revenue, stock, geolocation, bookings,
impression counts and delivery rollups."""
