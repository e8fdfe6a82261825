"""Named status sets. Each operator uses a different one, so they are kept apart."""

# Service bookings that hold a slot (overlap rule, upcoming outlook, deactivation cascade).
SVC_ACTIVE = ("PENDING", "CONFIRMED")
# Service bookings that earn revenue in the monthly and activity reports.
SVC_EARNING = ("CONFIRMED", "COMPLETED")
# Hotel stays that occupy a room (availability rule, thirty-day outlook).
HTL_OCCUPYING = ("CONFIRMED", "CHECKED_IN")
# Hotel stays counted as occupied days in the daily occupancy view.
HTL_STAYED = ("CONFIRMED", "CHECKED_IN", "CHECKED_OUT")

# Lifetime value segments of service members, with their lower bounds on spend.
SEGMENT_GOLD_MIN = 5000
SEGMENT_SILVER_MIN = 1000
SEGMENTS = ("Gold", "Silver", "Bronze", "New")
