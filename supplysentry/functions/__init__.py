"""``Column`` helpers evaluated by Spark over whole tables."""
