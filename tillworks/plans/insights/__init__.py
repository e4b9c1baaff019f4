"""Purchase analytics and models trained on purchase history."""
