"""The provider referral network."""
