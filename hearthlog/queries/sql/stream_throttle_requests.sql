SELECT * FROM $throttle_requests
