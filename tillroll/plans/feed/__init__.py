"""Jobs on the shop feed files: deliveries, arrival times and contents."""
