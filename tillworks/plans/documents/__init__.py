"""Jobs on the customer and product document collections."""
