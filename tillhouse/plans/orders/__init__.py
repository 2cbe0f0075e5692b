"""Business rules for orders: pricing, discounts, payments, numbering and review invitations."""
